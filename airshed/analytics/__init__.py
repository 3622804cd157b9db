"""Reports and statistical models on top of the raw tables and marts."""
