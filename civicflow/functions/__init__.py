"""Column expressions shared by every layer (JVM-side, whole-stage codegen)."""
