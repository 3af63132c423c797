"""Jobs that stage downloaded CSV files in a raw zone and load the smaller sources."""
