"""Writers: day-partitioned tables, keyed snapshots, exactly-once commits."""
