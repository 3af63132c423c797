"""The county dataset: cumulative case reports per county and day, joined with a mask-use survey."""
