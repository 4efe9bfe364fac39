"""Entity resolution: map raw dimension values to canonical institutions, types and dates."""
