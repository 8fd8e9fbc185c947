"""Writers: files, topics, search-index bulk payloads, JDBC and
SequenceFiles."""
