"""Column helpers shared by the analyses: months, money, ratios, ranking."""
