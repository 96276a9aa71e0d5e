"""Column expressions that parse one line or path. They all run inside the JVM."""
