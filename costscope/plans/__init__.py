"""Named queries over a folder of input tables, the scheduled jobs, and the
DuckDB reference SQL that states what each SQL-expressible query returns."""
