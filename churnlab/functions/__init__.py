"""Column expressions: every rule here is a JVM-side expression that fuses into one projection."""
