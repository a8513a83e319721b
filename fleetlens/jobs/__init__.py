"""Job entry points. Each takes a :class:`~fleetlens.jobs.run.Run`, updates tables or files, and can be rerun."""
