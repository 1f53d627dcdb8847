"""Tenant settings and the configuration derived from them: column layouts, ownership and table names."""
