"""Models and jobs: silver current state, gold marts, reports and refresh runs."""
