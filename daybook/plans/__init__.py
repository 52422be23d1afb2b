"""The jobs and audits. Every public function returns a DataFrame."""
