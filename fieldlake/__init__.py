"""Spark jobs for multi-tenant ERP data: field sales, attendance, retail sync and sign-ins."""
