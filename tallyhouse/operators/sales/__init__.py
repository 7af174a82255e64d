"""Point-of-sale data: cleaning, net sales, allocations, reports and campaigns."""
