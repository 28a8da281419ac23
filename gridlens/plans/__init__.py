"""End-to-end jobs: raw landing folder in, analysis tables out."""
