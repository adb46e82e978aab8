"""Jobs and reports over a folder of source tables or a written warehouse."""
