"""Sketches and samples: approximations with a stated error, at a fraction of the exact cost."""
