"""Entry points: each job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns its result as a DataFrame. Jobs that publish a table write it into the
session's shared folder (see ``corazon.session``) and return the table read back."""
