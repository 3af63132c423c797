"""Writers. None deletes a directory: tables are versioned, and exports require a new path."""
