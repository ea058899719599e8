from hypothesis import settings

# Disable deadlines because Spark's load on the machine makes per-example timings unreliable.
settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")
