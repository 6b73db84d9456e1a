"""Ship the code of Arrow-batch functions with the tasks that run them.

Functions handed to ``applyInPandas`` / ``mapInPandas`` are pickled on the
driver.  By default cloudpickle pickles them by reference, which needs the
package installed on every executor.  Registering a module "by value" makes
its functions and classes travel inside the task instead, so a job runs on a
cluster where only the driver has the package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(*modules: ModuleType) -> None:
    for m in modules:
        try:
            cloudpickle.register_pickle_by_value(m)
        except ValueError:
            pass
