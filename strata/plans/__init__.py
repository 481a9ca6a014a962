"""The warehouse: silver cleaning, the gold star schema, analytics and audits."""
