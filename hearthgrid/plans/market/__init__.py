"""Market-wide price, inventory and valuation analysis."""
