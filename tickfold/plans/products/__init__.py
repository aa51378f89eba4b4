"""Product and currency relationships: alias groups and exchange rates."""
