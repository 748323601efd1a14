"""The jobs: each public function taking ``(spark, root)`` reads the tables of
the folder ``root`` and returns the result DataFrame without executing it."""
