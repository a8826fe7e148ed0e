"""The jobs: each public function takes a SparkSession and the lake folder
holding the input tables and returns a lazy DataFrame."""
