"""Travel analytics on geotagged photos: which countries owners visited, and for how long."""
