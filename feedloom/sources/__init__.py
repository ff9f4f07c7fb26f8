"""Reading CSV feeds and tables; writing tables, CSV dumps and JDBC tables."""
