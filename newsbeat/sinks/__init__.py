"""Writers: message topic, text lines, result tables (append, merge, day replace), JDBC."""
