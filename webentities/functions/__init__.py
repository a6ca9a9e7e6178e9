"""Column expressions. They run inside the JVM unless their docstring says otherwise."""
