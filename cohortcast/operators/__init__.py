"""DataFrame operators that process many groups at once and scale to groups of any size."""
