"""Sources and sinks: landed tables, archives, observation files, station lists and the warehouse."""
