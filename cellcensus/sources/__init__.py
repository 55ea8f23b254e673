"""Where data comes from and goes to: typed tables, the CSV archive, file listings and result sinks."""
