"""The analyses: distributions, rain summary and derived tables, profiles, result documents
and the whole batch job."""
