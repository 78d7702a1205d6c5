"""Writers: delimited and report text lines, quoted CSV, the traffic table (append, exactly-once
export, atomic merge) and JDBC tables."""
