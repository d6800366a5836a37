"""Source tables, the lake's file operations and a sliced JDBC reader."""
