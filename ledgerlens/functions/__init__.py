"""Column-expression helpers; everything here builds JVM-side expressions."""
