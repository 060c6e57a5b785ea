"""DataFrame-to-DataFrame operators; none of them knows a table or column name."""
