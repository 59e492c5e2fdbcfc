"""Machine learning jobs on Spark. Each saves its model and test metrics to a given folder."""
