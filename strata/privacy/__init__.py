"""PII discovery, pseudonymization and role-based access control."""
