"""Topic modelling and topic evaluation reports for the dissatisfaction cohort."""
