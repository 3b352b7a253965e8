"""The jobs: each public function takes (spark, landing folder, parameters) and returns a DataFrame."""
