"""Air-quality analytics on the star schema: time series, reports, spatial analysis and sketches."""
