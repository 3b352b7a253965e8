"""Column expressions shared by the jobs (pure Column -> Column, all JVM-side built-ins)."""
