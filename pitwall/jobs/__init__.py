"""Jobs taking (spark, tables_dir) and returning one table, view or report."""
