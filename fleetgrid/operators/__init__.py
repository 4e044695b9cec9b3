"""DataFrame-to-DataFrame operators: ping cleaning, density, frames, regions, weather, metrics."""
