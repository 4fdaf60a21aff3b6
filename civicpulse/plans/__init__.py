"""Query functions of (session, table folder) and the jobs built from the operators."""
