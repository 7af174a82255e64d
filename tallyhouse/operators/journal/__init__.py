"""Point-of-sale journals: headerless spreadsheets in which each receipt spans consecutive rows."""
