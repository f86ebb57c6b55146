"""Registry models and the jobs that compose them."""
