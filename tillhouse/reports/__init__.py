"""Reports built on the models. Each is a function whose parameters are named after the models it reads."""
