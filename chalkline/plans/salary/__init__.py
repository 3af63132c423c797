"""The salary dataset: quarterly HR exports, with one row per appointment and no person id."""
