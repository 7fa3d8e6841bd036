"""The jobs' logical plans: stage, model, marts, reports, quality and refresh."""
