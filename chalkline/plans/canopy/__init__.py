"""The canopy dataset: percent tree cover for every 30 by 30 metre cell of a county."""
