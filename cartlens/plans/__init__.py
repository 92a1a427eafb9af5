"""DataFrame transformations that build the marketplace's tables and reports.

Arguments are named for their grain. `tables` maps names to the raw tables. `fact` has one row
per delivered order, priced item and review. `orders` has one row per order in the fact table.
"""
