"""Purchasing: order forms, outlet names, packs, checklists and the monthly supplies order."""
