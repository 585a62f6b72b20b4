SELECT * FROM ${write_audit_publish}
