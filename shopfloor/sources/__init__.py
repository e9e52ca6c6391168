"""Reading feeds, writing versioned tables and exporting documents."""
