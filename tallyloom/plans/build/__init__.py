"""Jobs that clean, harmonise and publish the tables."""
