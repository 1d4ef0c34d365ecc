"""Reading landed topics: explicit schemas, batch and stream readers, record
identity and copy removal (``topics``), and the mapping to and from Spark's
Kafka connector layout (``kafka``)."""
