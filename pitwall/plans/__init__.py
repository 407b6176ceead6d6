"""Plans: the cleaned (silver) tables, the reporting (gold) tables and the reports
built on them, each a DataFrame -> DataFrame function that triggers no action."""
