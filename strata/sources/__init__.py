"""Raw tables, their schemas, the CSV feed parser and the table sinks."""
