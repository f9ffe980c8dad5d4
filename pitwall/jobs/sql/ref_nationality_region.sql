SELECT nationality, region FROM nationality_regions
