"""I/O for landing files, the source manifest, input tables and the warehouse."""
