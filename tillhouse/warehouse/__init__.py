"""The snowflake-schema warehouse: dimensions, facts and the jobs that load them."""
