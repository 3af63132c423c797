"""Economic panel data: time series of GDP and female and male employment by country."""
