"""Models trained on meter readings.

Each module's ``train`` returns out-of-sample predictions, and writes an evaluation ``report`` and
the final ``model`` under an output directory. Its ``apply`` runs that saved model on new readings.
"""
