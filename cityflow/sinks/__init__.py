"""Writers: catalog tables, file exports, JDBC and topics."""
