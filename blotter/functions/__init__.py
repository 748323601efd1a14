"""Column expressions. All run inside the JVM except the two pandas UDFs in
``similarity`` and ``tdist``, which work on Arrow batches."""
